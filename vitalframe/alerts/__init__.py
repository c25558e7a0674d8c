"""The five alert rules, with message formatting, sort order and analysis tools."""
