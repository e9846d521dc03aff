"""Composed jobs: layer stages that write, check, log and gate, and the gated run."""

__all__ = []
