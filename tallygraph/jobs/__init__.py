"""Multi-step jobs. Each takes its inputs and an output directory, and writes named tables under that directory."""
