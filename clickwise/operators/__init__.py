"""Relational operators over DataFrames: windows, store merges, rankings, titles,
recommender steps, graph patterns and text exports."""
