"""DataFrame -> DataFrame building blocks of the conversions."""
