"""Generate bank payment files and summary reports, and read archived bank files."""
