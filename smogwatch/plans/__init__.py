"""Jobs: each function takes a session and the folder holding the landed tables.

Every job reads the whole tables of that folder and returns a DataFrame; jobs
that publish or archive write their output under the session's shared folder
first and return what they wrote, read back.
"""
