SELECT "check", severity, failed_rows, passed FROM quality WHERE ordinal = 6
