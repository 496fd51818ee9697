"""Jobs bound to a table root: each reads its tables and returns (or writes) a result."""
