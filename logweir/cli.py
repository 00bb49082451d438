"""Command-line interface: ``python -m logweir <command> --help``.

Each command is a function in ``logweir.commands`` whose parameters become CLI options. Parameters without a
default are required, so a missing source or sink is rejected before Spark starts.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from logweir.commands import COMMANDS, OPTION_HELP
from logweir.session import build_session
from logweir.sources.cassandra import PORT
from logweir.sources.results import ResultTables, open_results
from logweir.sources.topics import Broker, open_broker
from logweir.storage import Folder
from logweir.streaming.event_time import WATERMARK_DELAY_MS
from logweir.streaming.runs import TRIGGER_INTERVAL_MS, RunMode, Run


def main(argv: Sequence[str] | None = None) -> None:
    options = parse_options(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("logweir").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"logweir {options.command}"
    )
    command = COMMANDS[options.command]
    with ExitStack() as stack:
        parameters = inspect.signature(command).parameters.values()
        command(
            *(
                _resolve_argument(parameter, options, spark, stack)
                for parameter in parameters
            )
        )


def parse_options(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="logweir", description="Web-log analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        summary = command.__doc__.splitlines()[0]
        _add_command_options(
            subparsers.add_parser(name, help=summary, description=command.__doc__),
            command,
        )
    return parser.parse_args(argv)


def _add_command_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    for name, parameter in inspect.signature(command).parameters.items():
        annotation, default = parameter.annotation, parameter.default
        if annotation is Run:
            _add_option(parser, "checkpoint")
            _add_option(
                parser,
                "mode",
                RunMode.LIVE.value,
                choices=[mode.value for mode in RunMode],
            )
            _add_option(parser, "delay_ms", WATERMARK_DELAY_MS, type=int)
            _add_option(parser, "interval_ms", TRIGGER_INTERVAL_MS, type=int)
        elif annotation is Broker:
            _add_option(parser, "broker")
            _add_option(
                parser,
                "broker_option",
                None,
                action="append",
                type=_parse_key_value,
                metavar="KEY=VALUE",
            )
        elif annotation is ResultTables:
            _add_option(parser, "store")
            _add_option(parser, "store_port", PORT, type=int)
            _add_option(parser, "store_user", None)
            _add_option(parser, "store_password", None)
        elif get_origin(annotation) is Sequence:
            _add_option(parser, name, [], action="append", type=_parse_text_arg)
        elif annotation is bool:
            _add_option(parser, name, default, action="store_true")
        elif get_origin(annotation) is Literal:
            _add_option(parser, name, default, choices=get_args(annotation))
        elif annotation is not SparkSession:
            numeric_type = next(
                (t for t in (int, float) if t in (annotation, *get_args(annotation))),
                None,
            )
            _add_option(parser, name, default, type=numeric_type or _parse_text_arg)


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    default: object = inspect.Parameter.empty,
    **kwargs,
) -> None:
    required = default is inspect.Parameter.empty
    suffix = (
        "" if required or default in (None, False, []) else " (default: %(default)s)"
    )
    kwargs = (kwargs or {"type": _parse_text_arg}) | (
        {"required": True} if required else {"default": default}
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}", help=OPTION_HELP[name] + suffix, **kwargs
    )


def _parse_text_arg(value: str) -> str:
    if not value.strip():
        raise argparse.ArgumentTypeError("must not be empty")
    return value


def _parse_key_value(value: str) -> tuple[str, str]:
    key, separator, option_value = value.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("must be KEY=VALUE")
    return key, option_value


def _resolve_argument(
    parameter: inspect.Parameter,
    options: argparse.Namespace,
    spark: SparkSession,
    stack: ExitStack,
):
    annotation = parameter.annotation
    if annotation is SparkSession:
        return spark
    if annotation is Run:
        checkpoint = Folder(spark, options.checkpoint)
        return stack.enter_context(
            Run(checkpoint, options.mode, options.delay_ms, options.interval_ms)
        )
    if annotation is Broker:
        return open_broker(spark, options.broker, dict(options.broker_option or ()))
    if annotation is ResultTables:
        password = options.store_password or (
            options.store_user and os.environ.get("LOGWEIR_STORE_PASSWORD")
        )
        return open_results(
            spark, options.store, options.store_port, options.store_user, password
        )
    value = getattr(options, parameter.name)
    return (
        Folder(spark, value)
        if value is not None and Folder in (annotation, *get_args(annotation))
        else value
    )
