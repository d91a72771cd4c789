"""DataFrame-to-DataFrame operators: cleaning, filtering, aggregation, ordering,
time series, rule labelling, text features, sampling, models and forecasts."""
