"""Composition of the reference SQL kept beside each job.

Each job's reference SQL is one SELECT over the raw tables and the names of
the jobs it builds on; ``chain`` turns a list of (name, select) pairs into one
statement with common table expressions.
"""

from __future__ import annotations


def chain(*steps: tuple[str, str], final: str) -> str:
    seen: list[tuple[str, str]] = []
    names: set[str] = set()
    for name, body in steps:
        if name not in names:
            names.add(name)
            seen.append((name, body))
    final = final.strip()
    if not seen:
        return final
    ctes = ",\n".join(f"{n} AS (\n{b.strip()}\n)" for n, b in seen)
    if final[:4].upper() == "WITH":
        return f"WITH {ctes},\n{final[4:].lstrip()}"
    return f"WITH {ctes}\n{final}"
