"""Readers and writers: feeds, the position log, timetable files and stored tables."""
