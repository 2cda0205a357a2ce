"""Entry point for ``python -m verdance``."""

from verdance.cli import main

main()
