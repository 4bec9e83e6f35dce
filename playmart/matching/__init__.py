"""Diagnostics and alternative strategies for matching plays to catalogue songs.

Most results depend only on a play's song, artist and length. They are computed once per distinct
combination, so popular songs do not cause data skew.
"""
