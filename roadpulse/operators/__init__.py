"""DataFrame -> DataFrame operators over topic records, lake lines and readings."""
