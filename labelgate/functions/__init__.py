"""Column expressions and Arrow-batched numeric kernels used by the operators."""
