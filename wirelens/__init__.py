"""wirelens: a Spark-native engine for financial news analytics.

Articles land as raw API responses (Bronze), are enriched with cleaned text,
lexicon sentiment, commodity and ticker mentions, an impact score and
publication-time features (Silver), and are summarised into daily sentiment,
commodity trends and top stories (Gold). Every transform is a plain
``DataFrame -> DataFrame`` function built from native Spark expressions, so
Catalyst can prune, push down and code-generate the whole chain.
"""

__version__ = "0.1.0"
