"""DataFrame-to-DataFrame operators, grouped by concern.

``inventory``, ``storage``, ``planning``, ``access``, ``attempts``, ``history`` and ``insights``
compute; ``movement`` and ``copies`` write tables; ``joins`` holds the size-checked join helpers.
"""
