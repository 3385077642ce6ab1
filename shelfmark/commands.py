"""Build CLI subcommands from function signatures."""

import argparse
import inspect
from collections.abc import Callable, Iterable, Mapping


def add_commands(
    subparsers, commands: Iterable[Callable], options: Mapping[str, dict]
) -> None:
    """Register a subcommand named after each function. Parsing stores the selected function as ``command``.

    Each function takes a SparkSession first. Its remaining parameters become CLI options, configured by
    their entries in ``options``; those without a default are required.
    """
    for command in commands:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        parser = subparsers.add_parser(name, help=help_text, description=help_text)
        parser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            is_required = parameter.default is parameter.empty
            parser.add_argument(
                flag,
                required=is_required,
                default=argparse.SUPPRESS,
                **options[parameter.name],
            )
