"""SQL idioms for working on the arrays inside one row."""


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once. Written into a lambda, it would be evaluated for every element."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine: str) -> str:
    """The running fold of an array, where ``combine`` is a template for two operands.

    Appending to an array in a fold copies it each time. Here every element takes in the one 1, 2,
    4, ... places before it, so a text with very many matches does not take quadratic time.
    """
    taken_in = combine.format("_own", "_sums[_at - shiftleft(1, _step)]")
    step = f"transform(_sums, (_own, _at) -> if(_at < shiftleft(1, _step), _own, {taken_in}))"
    steps = "sequence(0, int(log2(size(_values) + 1)))"
    return let(
        "_values", values, f"aggregate({steps}, _values, (_sums, _step) -> {step})"
    )


def quoted(text: str) -> str:
    """A raw string literal, so that the backslashes of a pattern reach the regex engine."""
    if "'" in text:
        raise ValueError(f"A raw literal cannot hold a single quote: {text}")
    return f"r'{text}'"


def luhn_remainder(digits: str) -> str:
    """The Luhn sum of a non-empty string of digits, modulo 10; a valid number gives 0."""
    doubled = "(ascii(_d) - 48) * 2 - if(_d > '4', 9, 0)"
    term = f"(_d, _i) -> if(_i % 2 = 0, ascii(_d) - 48, {doubled})"
    terms = f"transform(split(reverse({digits}), ''), {term})"
    return f"aggregate({terms}, 0, (_a, _b) -> _a + _b) % 10"
