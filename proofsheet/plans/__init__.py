"""End-to-end jobs. Each takes the input ``Tables`` and an output directory, writes there and returns a ``JobResult``.

Jobs never modify their input and are idempotent, so they can be rerun after an interruption.
"""
