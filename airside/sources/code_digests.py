"""Detect changes to the code that builds a table, so an upgrade rebuilds the affected tables."""

import ast
import hashlib
import inspect
import sys
from collections.abc import Callable, Iterator
from functools import cache
from importlib.util import resolve_name

_DOCSTRING_NODE_TYPES = (ast.Module, ast.ClassDef, ast.FunctionDef)


def code_digest(function: Callable) -> str:
    """Hash a function's module and everything it imports from its own package or this library.

    Transitive imports are included; comments, docstrings and formatting are ignored. Other packages
    and code without a source file, such as notebook cells, are not tracked.
    """
    return _compute_module_digest(getattr(function, "func", function).__module__)


@cache
def _compute_module_digest(module: str) -> str:
    packages = {_get_root_package(module), _get_root_package(__name__)}
    sources, pending = {}, [module]
    while pending:
        name = pending.pop()
        if (
            name not in sources
            and name in sys.modules
            and _get_root_package(name) in packages
        ):
            sources[name], imports = _read(name)
            pending.extend(imports)
    return hashlib.sha256(repr(sorted(sources.items())).encode()).hexdigest()[:16]


@cache
def _read(name: str) -> tuple[str, list[str]]:
    """Return a loaded module's normalized source and the imported names that may be modules."""
    try:
        tree = ast.parse(inspect.getsource(sys.modules[name]))
    except (OSError, TypeError):
        return "", []
    for node in ast.walk(tree):
        if (
            isinstance(node, _DOCSTRING_NODE_TYPES)
            and ast.get_docstring(node) is not None
        ):
            del node.body[0]
    return ast.unparse(tree), list(_iter_imports(tree, sys.modules[name].__package__))


def _iter_imports(tree: ast.Module, package: str | None) -> Iterator[str]:
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            yield from (alias.name for alias in node.names)
        elif isinstance(node, ast.ImportFrom):
            parent = resolve_name("." * node.level + (node.module or ""), package)
            yield parent
            yield from (f"{parent}.{alias.name}" for alias in node.names)


def _get_root_package(module: str) -> str:
    return module.partition(".")[0]
