"""Column expressions over post text: cashtags, word tokens, lexicon scores.

Everything here is a JVM-side expression, so it runs inside the scan stage
with no Python round trip and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A cashtag is "$" followed by a maximal run of upper-case ASCII letters; the run
# is the ticker.  "$Goog" gives G, "$BRK-B" gives BRK, "$aapl" and "$5" give none.
CASHTAG_PATTERN = r"\$([A-Z]+)"

# The sentiment tokenizer splits lower-cased text at every character outside
# a-z and underscore: digits, punctuation, white space and non-ASCII letters.
TOKEN_SEPARATOR = r"[^a-z_]+"

# Largest lexicon whose words batch jobs put into their plans.  They join bigger
# ones instead (see ``Lexicon``).
INLINE_LEXICON_LIMIT = 50_000


def mentions(text: Column) -> Column:
    """Array of tickers, one per cashtag occurrence, in text order (null text: null)."""
    return F.regexp_extract_all(text, F.lit(CASHTAG_PATTERN), 1)


def raw_tokens(text: Column) -> Column:
    """Lower-cased split of the text; empty strings appear at the edges."""
    return F.split(F.lower(text), TOKEN_SEPARATOR)


def word_tokens(text: Column) -> Column:
    """The tokens the scorer sees, empty ones dropped."""
    return F.filter(raw_tokens(text), lambda t: t != F.lit(""))


def ascii_space_tokens(text: Column) -> Column:
    """The polarity counter's tokenizer: drop non-ASCII, split on single spaces.

    Empty tokens are kept so positions match a plain space split.
    """
    return F.split(F.regexp_replace(text, r"[^\x00-\x7F]", ""), " ", -1)


def sign_of(value: Column) -> Column:
    """-1, 0 or 1 as an int."""
    return F.signum(value).cast("int")


def color_of(value: Column) -> Column:
    """Display colour of a sentiment value: green above 0, red below, blue at 0."""
    return (
        F.when(value > 0, F.lit("green"))
        .when(value < 0, F.lit("red"))
        .otherwise(F.lit("blue"))
    )


def _one_of(words: list[str]):
    return lambda token: token.isin(words)


class Lexicon:
    """A word list with integer weights, loaded from a (word, weight) table.

    Scoring looks tokens up in one hash set of words per distinct weight, a per-row
    expression with no join or shuffle.  Batch jobs join the table instead once it
    has more than ``limit`` rows (:meth:`scored`, :meth:`polarity_hits`), so that
    plans stay small.  Streams always use the sets.  Both give the same scores.
    """

    def __init__(self, weights: dict[str, int] | None, table: DataFrame | None):
        self.weights = weights
        self.table = table

    @classmethod
    def from_table(cls, table: DataFrame, limit: int = INLINE_LEXICON_LIMIT) -> "Lexicon":
        words = table.select(F.col("word").cast("string"), F.col("weight").cast("int"))
        rows = words.limit(limit + 1).collect()
        if len(rows) > limit:
            return cls(None, words)
        weights = {r["word"]: int(r["weight"]) for r in rows if r["word"] is not None}
        return cls(weights, words)

    @classmethod
    def from_weights(cls, weights: dict[str, int]) -> "Lexicon":
        return cls(dict(weights), None)

    @property
    def inline(self) -> bool:
        return self.weights is not None

    def _words_by_weight(self) -> dict[int, list[str]]:
        weights = self.weights
        if weights is None:
            weights = {r["word"]: r["weight"] for r in self.table.where("word is not null").collect()}
        groups: dict[int, list[str]] = {}
        for word, weight in sorted(weights.items()):
            groups.setdefault(int(weight or 0), []).append(word)
        return groups

    def score(self, text: Column) -> Column:
        """Sum of weights over the scorer's tokens; repeats count; null text is 0."""
        groups = {w: words for w, words in self._words_by_weight().items() if w}

        def total(tokens: Column) -> Column:
            hits = [F.size(F.filter(tokens, _one_of(words))) * weight for weight, words in groups.items()]
            return sum(hits, F.lit(0)).cast("bigint")

        # The one-element array gives the tokens a name, so the text is split once.
        return F.coalesce(F.get(F.transform(F.array(raw_tokens(text)), total), F.lit(0)), F.lit(0).cast("bigint"))

    def weight_of(self, word: Column) -> Column:
        """Weight of a single case-sensitive word, null when not in the lexicon."""
        found = F.lit(None).cast("int")
        for weight, words in self._words_by_weight().items():
            found = F.when(word.isin(words), weight).otherwise(found)
        return found

    def polarity_counts(self, text: Column) -> tuple[Column, Column]:
        """Positive and negative hits of the ASCII, space-split, case-sensitive tokenizer."""
        groups, tokens = self._words_by_weight(), ascii_space_tokens(text)
        positive = [word for weight, words in groups.items() if weight > 0 for word in words]
        negative = [word for weight, words in groups.items() if weight < 0 for word in words]
        counts = (F.size(F.filter(tokens, _one_of(words))) for words in (positive, negative))
        return tuple(F.when(text.isNull(), F.lit(0)).otherwise(n).cast("bigint") for n in counts)

    def scored(self, df: DataFrame, key: list[str], text: str = "text", out: str = "score") -> DataFrame:
        """``df`` with ``out`` = score of ``df[text]``: inline when the lexicon is
        small enough, else by joining its table.  ``key`` identifies rows."""
        if self.inline:
            return df.withColumn(out, self.score(F.col(text)))
        return self.score_by_join(df, key, text, out)

    def polarity_hits(self, df: DataFrame, key: list[str], text: str = "text") -> DataFrame:
        """Rows (key, position, word, weight) of the space-split, ASCII, case-sensitive hits."""
        tokens = df.select(*key, F.posexplode(ascii_space_tokens(F.col(text))).alias("position", "word"))
        if self.inline:
            return tokens.withColumn("weight", self.weight_of(F.col("word"))).where(F.col("weight").isNotNull())
        return tokens.join(self.table, "word").where(F.col("weight").isNotNull())

    def score_by_join(self, df: DataFrame, key: list[str], text: str, out: str) -> DataFrame:
        """Score ``df[text]`` by exploding tokens and joining the lexicon table.

        The fallback for lexicons too large to inline: one shuffle on ``key``.
        ``key`` must identify rows of ``df``.
        """
        table = self.table
        if table is None:
            raise ValueError("no lexicon table to join")
        tokens = df.select(*key, F.explode(raw_tokens(F.col(text))).alias("word"))
        hits = (
            tokens.join(table, "word")
            .groupBy(*key)
            .agg(F.sum(F.col("weight").cast("bigint")).alias(out))
        )
        return df.join(hits, key, "left").withColumn(
            out, F.coalesce(F.col(out), F.lit(0).cast("bigint"))
        )
