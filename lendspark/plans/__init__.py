"""Runnable jobs: each takes (spark, root) where root is the folder of table exports."""
