"""Restartable streaming jobs that keep tables up to date, even when pulls arrive out of order.

Each job processes all available data and stops. When rerun on the same lake, it resumes from its checkpoint
and reads only new files.
"""
