"""DataFrame-in, DataFrame-out operators; see each module's docstring."""
