"""Readers for the warehouse inputs: bronze tables and delivered CSV feeds."""
