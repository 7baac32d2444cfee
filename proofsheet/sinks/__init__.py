"""Writers for result tables and CSV worklists. Each new result atomically supersedes the previous one."""
