"""Reusable table operators: cleansing, key assignment, ranking, joins."""
