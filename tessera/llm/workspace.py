"""Folders for what one run of an operator writes and reads again."""

from tessera.workspace import Workspace

__all__ = ["Workspace"]
