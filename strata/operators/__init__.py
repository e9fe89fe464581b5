"""DataFrame -> DataFrame operators of the claim pipelines."""
