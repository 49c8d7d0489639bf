"""DataFrame -> DataFrame operators over tagged lines and typed records."""
