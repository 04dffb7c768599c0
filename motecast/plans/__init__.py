"""Air-quality business logic, as ``DataFrame -> DataFrame`` transformations with no I/O."""
