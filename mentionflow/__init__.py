"""Spark jobs for stock-market chatter: mentions, sentiment, leaderboards, price bars and live views."""
