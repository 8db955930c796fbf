"""Named queries, each a function of a session and a folder of input tables.

A query starts from the raw tables and shares nothing with earlier calls. The tables and feeds that it writes go to
``Options.output_dir``, or to a new folder in the session's shared folder.
"""
