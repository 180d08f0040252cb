"""Preparation of training text: filters, scores, searches and packing over document tables."""
