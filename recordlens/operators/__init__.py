"""Grouping, ranking, vocabulary and split operators (``DataFrame -> DataFrame``)."""
