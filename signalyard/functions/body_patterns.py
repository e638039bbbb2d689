"""Regex patterns for classifying log bodies and extracting signals from them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from signalyard.functions.columns import with_sql_columns, case_when


def with_searchable_body(rows: DataFrame) -> DataFrame:
    """Add the ``body_text`` and ``body_lower`` columns required by ``BodyPattern``."""
    return with_sql_columns(
        with_sql_columns(rows, body_text="coalesce(body, '')"),
        body_lower="lower(body_text)",
    )


@dataclass(frozen=True)
class BodyPattern:
    """A regex matched anywhere in the log body, using ASCII case folding and character classes.

    Every match must contain one of the lowercase substrings in ``cues``. Substring checks are much cheaper than regex
    searches, so they act as a prefilter that skips most searches without changing the result.
    """

    regex: str
    cues: str
    ignore_case: bool = True

    def found(self) -> str:
        """Return a SQL predicate that is true if the body contains a match."""
        return f"({self._cued()} AND body_text RLIKE {self._literal()})"

    def captured(self) -> str:
        """Return SQL that extracts the first capture group of the first match, or null if there is no match."""
        return (
            f"IF({self.found()}, regexp_extract(body_text, {self._literal()}, 1), NULL)"
        )

    def _cued(self) -> str:
        return (
            "("
            + " OR ".join(
                f"contains(body_lower, '{substring}')"
                for substring in self.cues.split()
            )
            + ")"
        )

    def _literal(self) -> str:
        flags = "(?di)" if self.ignore_case else "(?d)"
        return f"r'{flags}{self.regex}'"


# Signal patterns. Lookbehinds and possessive quantifiers keep matching linear on long runs of digits or letters.
STACK_TRACE = BodyPattern(
    r"at\s+[\w.$]+\(\w+\.java:\d+\)|Traceback \(most recent call|goroutine \d+",
    cues=".java: traceback goroutine",
    ignore_case=False,
)
GC_EVENT = BodyPattern(
    r"gc\s*pause|full\s*gc|stop.the.world|concurrent\s*mark", "gc world concurrent"
)
MILLISECONDS = BodyPattern(
    r"(?<!\d)(\d++\.?\d*+)\s*(?:ms|milliseconds)", "ms milliseconds"
)
EXCEPTION = BodyPattern(
    r"exception|error|fatal|panic|traceback|stack\s*trace",
    "exception error fatal panic trace",
)
EXCEPTION_TYPE = BodyPattern(
    r"(?<![a-zA-Z])[a-z]*+([A-Z][a-zA-Z]*(?:Exception|Error|Fault))",
    "exception error fault",
    ignore_case=False,
)
CONNECTION_FAILURE = BodyPattern(
    r"connection\s*(?:timeout|refused|reset)", "connection"
)
LATENCY_MENTION = BodyPattern(
    r"latency|response\s*time|duration", "latency response duration"
)
LATENCY_VALUE = BodyPattern(
    r"(?:latency|duration|time)[=:\s]*(\d+\.?\d*)", "latency duration time"
)
POOL_WAIT = BodyPattern(
    r"waited?\s*(\d++\.?\d*+)\s*+(?:ms|milliseconds)?\s*(?:for\s*connection|from\s*pool)",
    "waite",
)
RETRY_NUMBER = BodyPattern(r"(?:retry|attempt)\s*+[#:=]?\s*(\d+)", "retry attempt")
SECURITY = BodyPattern(
    r"unauthorized|forbidden|authentication\s*fail|invalid\s*token|sql\s*injection|xss",
    cues="auth forbidden token injection xss",
)

DEFAULT_CATEGORY = "normal_operation"

# Log categories in order of precedence: the first matching pattern determines the category.
CATEGORY_PATTERNS = {
    "oom_error": BodyPattern(r"out\s*of\s*memory|OOM|heap\s*space", "memory oom heap"),
    "gc_event": GC_EVENT,
    "connection_timeout": BodyPattern(r"connection\s*timed?\s*out", "connection"),
    "connection_refused": BodyPattern(r"connection\s*refused", "refused"),
    "connection_pool_wait": BodyPattern(
        r"pool\s*(wait|exhaust)|waited\s*\d(?:(?!waited\s*\d).)*?for\s*connection",
        "pool waited",
    ),
    "db_query_error": BodyPattern(
        r"sql\s*exception|deadlock|query\s*timeout", "sql deadlock query"
    ),
    "auth_failure": BodyPattern(
        r"unauthorized|authentication\s*fail|invalid\s*token", "auth token"
    ),
    "permission_denied": BodyPattern(
        r"forbidden|access\s*denied|permission", "forbidden denied permission"
    ),
    "thread_pool_exhaustion": BodyPattern(
        r"thread\s*pool\s*(exhaust|reject)|RejectedExecution", "pool rejected"
    ),
    "circuit_breaker_open": BodyPattern(r"circuit\s*breaker\s*(open|trip)", "breaker"),
    "retry_exhausted": BodyPattern(r"retr(y|ies)\s*(exhaust|exceed|fail)", "retr"),
    "http_server_error": BodyPattern(
        r"5\d{2}\s*(internal server|bad gateway|service unavailable|gateway timeout)",
        "internal gateway unavailable",
    ),
    "http_client_error": BodyPattern(
        r"4\d{2}\s*(bad request|not found|method not allowed)", "bad found method"
    ),
    "stack_trace": STACK_TRACE,
    "startup_shutdown": BodyPattern(
        r"start(ed|ing)|stop(ped|ping)|shutdown|initializ", "start stop shutdown init"
    ),
    "health_check": BodyPattern(r"health|readiness|liveness|ping", "health ness ping"),
}


def body_category() -> str:
    """Return SQL that classifies the log body. Requires the columns added by ``with_searchable_body``."""
    return case_when(
        ((name, pattern.found()) for name, pattern in CATEGORY_PATTERNS.items()),
        DEFAULT_CATEGORY,
    )
