"""Statistical models fitted jointly across all drugs."""
