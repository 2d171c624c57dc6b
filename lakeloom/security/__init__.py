"""Row-level security, data masking and column-level security for customer 360.

A service or job applies these transforms on behalf of a user. They do not restrict direct access to the
Gold files, which must be controlled with storage permissions.
"""
