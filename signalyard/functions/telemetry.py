"""SQL predicates for trace ids, span ids and severities."""

ERROR_SEVERITIES = ("ERROR", "CRITICAL", "FATAL")
WARNING_SEVERITIES = ("WARN", "WARNING")


def is_valid_trace_id(trace_id: str) -> str:
    """Check whether a trace id is exactly 32 hexadecimal digits."""
    return rf"({trace_id} RLIKE r'\A[0-9a-fA-F]{{32}}\z')"


def is_valid_span_id(span_id: str) -> str:
    """Check whether a span id is exactly 16 hexadecimal digits."""
    return rf"({span_id} RLIKE r'\A[0-9a-fA-F]{{16}}\z')"


def is_nonzero_trace_id(trace_id: str) -> str:
    """Check whether a trace id is valid and not the all-zero id that producers use for "no trace"."""
    return f"({is_valid_trace_id(trace_id)} AND {trace_id} != repeat('0', 32))"


def is_error(severity: str) -> str:
    """Check whether a severity exactly matches an error level."""
    return f"({severity} IN {ERROR_SEVERITIES})"


def is_warning(severity: str) -> str:
    """Check whether a severity exactly matches a warning level."""
    return f"({severity} IN {WARNING_SEVERITIES})"
