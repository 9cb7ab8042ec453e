"""Command-line entry point for the corpus jobs: ``python -m tumbleturn.llm COMMAND ARGUMENTS``."""

from tumbleturn.cli import get_module_commands, main
from tumbleturn.llm import queries

if __name__ == "__main__":
    main(available=get_module_commands(queries))
