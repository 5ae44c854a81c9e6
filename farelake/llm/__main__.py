"""Entry point for ``python -m farelake.llm``."""

from farelake.llm.cli import main

main()
