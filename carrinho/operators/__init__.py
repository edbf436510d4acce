"""Generic DataFrame -> DataFrame operators; retail rules are passed in as data."""
