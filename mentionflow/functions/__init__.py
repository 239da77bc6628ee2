"""Column expressions: cashtags, tokens, the lexicon, time grains and delimited fields."""
