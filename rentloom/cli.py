"""Run a job from the command line: ``python -m rentloom JOB --data DIR --output DIR``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import NoneType

from pyspark.sql import DataFrame

from rentloom import plans
from rentloom.models.methods import Budget, Method, method_named
from rentloom.operators.incremental import Months
from rentloom.operators.selection import FeatureRules
from rentloom.plans.experiments import Trial
from rentloom.plans.pets import StudyColumns
from rentloom.session import create_session
from rentloom.settings import Experiment
from rentloom.storage.outputs import Outputs

# Job parameters that take a config object, mapped to its class and the fields exposed as CLI options.
SETTINGS = {
    "experiment": (Experiment, ("seed", "version", "n_folds")),
    "budget": (
        Budget,
        ("max_rounds", "patience", "partitions", "report_every", "checkpoint_every"),
    ),
    "rules": (FeatureRules, ("null_limit", "null_share")),
    "roles": (StudyColumns, ("key", "treatment", "outcome", "excluded")),
}


def _method(text: str) -> Method:
    name, *hyperparams = text.split(":")
    return method_named(
        name,
        *[
            cast(value) if value else None
            for cast, value in zip((float, int), hyperparams)
        ],
    )


def _trial(text: str) -> Trial:
    name, method, learning_rate, max_depth, *target = text.split(":")
    return Trial(name, method, float(learning_rate), int(max_depth), *target)


def _bounds(text: str) -> tuple[float, float]:
    low, high = text.split(":")
    return float(low), float(high)


# Job parameters with multi-part values, mapped to their argparse keyword arguments.
COMPOUND_OPTIONS = {
    "methods": {"type": _method, "nargs": "+", "metavar": "METHOD[:RATE[:DEPTH]]"},
    "trials": {
        "type": _trial,
        "nargs": "+",
        "metavar": "NAME:METHOD:RATE:DEPTH[:TARGET]",
    },
    "months": {"type": Months.parse, "nargs": "+", "metavar": "FIRST[..LAST]"},
    "clip": {"type": _bounds, "metavar": "LOW:HIGH"},
    "clip_bounds": {"type": _bounds, "nargs": "+", "metavar": "LOW:HIGH"},
    "class_weightings": {"nargs": "+"},
    "term_ids": {"nargs": "+"},
}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``rentloom.plans`` that take ``spark`` and ``data_dir``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_job_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                has_job_signature
                and function.__module__ == module.__name__
                and not name.startswith(("_", "read_"))
            ):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: type, default: object
) -> None:
    by_type = {
        bool: {"action": argparse.BooleanOptionalAction},
        tuple: {"nargs": "*"},
        NoneType: {"type": float},
    }
    kwargs = (
        {"required": True}
        if default is inspect.Parameter.empty
        else {"help": "default: %(default)s"}
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        **by_type.get(kind, {"type": kind}),
        **kwargs,
    )


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rentloom", description="Rent prediction and causal analysis jobs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="folder of the inputs"
        )
        subparser.add_argument(
            "--output",
            dest="output_dir",
            required=True,
            help="folder for all that is stored",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print (default: 20)"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name in SETTINGS:
                config_cls, fields = SETTINGS[parameter.name]
                for field in fields:
                    _add_option(
                        subparser,
                        field,
                        type(getattr(config_cls, field)),
                        getattr(config_cls, field),
                    )
            elif parameter.name in COMPOUND_OPTIONS:
                option = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    option,
                    default=parameter.default,
                    **COMPOUND_OPTIONS[parameter.name],
                )
            elif (
                parameter.annotation in (bool, int, float, str)
                and parameter.name != "output_dir"
            ):
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, write its result to ``results/<job>`` in the output directory and print the first rows."""
    jobs = find_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rentloom").setLevel(logging.INFO)

    job = jobs[options["job"]]
    job_params = inspect.signature(job).parameters
    job_kwargs = {name: value for name, value in options.items() if name in job_params}
    for name, (config_cls, fields) in SETTINGS.items():
        if name in job_params:
            job_kwargs[name] = config_cls(**{field: options[field] for field in fields})

    spark = create_session(f"rentloom {options['job']}")
    result_df = Outputs(spark, options["output_dir"]).write(
        f"results/{options['job']}", job(spark, **job_kwargs)
    )
    if options["show"]:
        result_df.show(options["show"])
