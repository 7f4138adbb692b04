"""Sources: table scans, landed news, raw API payloads, prices and tone scores."""
