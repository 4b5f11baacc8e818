"""DataFrame -> DataFrame operators of the time clock."""
