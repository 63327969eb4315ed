"""Jobs that span multiple layers: the hourly pipeline and its recovery drills."""
