"""DataFrame -> DataFrame building blocks: cleaning, profiling, sampling, encoding,
models, tuning and metrics."""
