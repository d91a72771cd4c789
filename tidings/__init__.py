"""tidings: a PySpark engine for collections of news articles.

It lands, merges and cleans multi-feed article tables, reports data quality,
answers faceted search and trend queries, labels articles with keyword rules,
ranks TF-IDF terms, trains and evaluates text classifiers and forecasts
publishing volume. Every operator is a plain function from DataFrame to
DataFrame, so Catalyst plans and optimises each query as a whole.
"""

__version__ = "0.1.0"
