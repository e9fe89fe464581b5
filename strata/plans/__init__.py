"""Jobs of the claim pipelines and named views over stored tables."""
