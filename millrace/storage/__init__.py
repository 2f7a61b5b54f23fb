"""Storage targets for job output: file datasets, catalog tables, databases and scratch space."""
