"""DataFrame-to-DataFrame operators.

They never collect data; the only writes are small lookup tables staged in the shared
folder so that their size can be checked before they are broadcast.
"""
