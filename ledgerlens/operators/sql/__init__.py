"""Reference SQL for the queries, in the DuckDB dialect, over the raw tables as views.

Each ``<name>.sql`` states what the query of that name returns, written independently
of the Spark code, so tests can compare the two. A first line ``-- needs: a b`` names the
other statements it reads; :func:`reference_sql` inlines them as common table expressions. Names
without a statement here (:func:`given`) are results that must be at hand as views as well.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _needs(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            return line.split(":", 1)[1].split()
    return []


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def given(name: str) -> list[str]:
    """What the statement for ``name`` reads besides the raw tables and other statements."""
    return [dep for dep in _needs(_text(name)) if dep not in available()]


def reference_sql(name: str) -> str:
    """The statement for ``name`` with every statement it needs inlined."""
    text = _text(name)
    needs = [dep for dep in _needs(text) if dep in available()]
    if not needs:
        return _body(name)
    ctes = ",\n".join(f"{dep} AS (\n{_body(dep)}\n)" for dep in needs)
    body = "\n".join(line for line in text.splitlines() if not line.startswith("-- needs:")).strip()
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def _body(name: str) -> str:
    text = _text(name)
    return "\n".join(line for line in text.splitlines() if not line.startswith("-- needs:")).strip()
