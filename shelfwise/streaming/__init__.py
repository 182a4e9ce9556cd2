"""Structured Streaming versions of the loads.

Staged files are read with the declared schema as they arrive; every query
keeps a checkpoint in the shared warehouse folder, so a stopped or failed
stream resumes where it left off without losing or repeating rows.
"""
