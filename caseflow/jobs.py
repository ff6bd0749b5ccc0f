"""All ready-to-run jobs by name. Each takes a session and the folder of the input tables."""

import inspect
from types import ModuleType

from caseflow.models import queries as models
from caseflow.plans.bronze import queries as bronze
from caseflow.plans.gold import queries as gold
from caseflow.plans.questions import queries as questions
from caseflow.plans.refresh import full_refresh
from caseflow.plans.silver import queries as silver
from caseflow.session import Job
from caseflow.streaming import queries as streaming


def _public_functions(module: ModuleType) -> dict[str, Job]:
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS: dict[str, Job] = {
    "full_refresh": full_refresh,
    **_public_functions(bronze),
    **_public_functions(silver),
    **_public_functions(gold),
    **_public_functions(questions),
    **_public_functions(models),
    **_public_functions(streaming),
}
