"""Generic ``DataFrame -> DataFrame`` patterns, parameterised by column names."""
