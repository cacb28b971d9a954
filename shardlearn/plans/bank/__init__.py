"""Jobs for a bank's deposit campaign, from raw CSV exports to predictions."""
