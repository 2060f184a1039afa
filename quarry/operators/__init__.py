"""DataFrame-to-DataFrame building blocks: relational helpers, statistics, features,
models, evaluation and item similarity."""
