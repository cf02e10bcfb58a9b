"""DataFrame-to-DataFrame operators of the lake: cleaning, type-2 merging,
history reads, marts, quality checks and profiling."""
