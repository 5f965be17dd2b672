"""Generic DataFrame operators; none of them knows about fish or surveys."""
