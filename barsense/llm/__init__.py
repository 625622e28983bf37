"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame and returns one.  Each reads only the columns
that it names, so further columns never clash with its own.  Work tables that
are read more than once are written below the session's checkpoint folder.
"""
