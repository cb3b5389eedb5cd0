"""Templates and the de-identification stage."""

from masquerade.plans.stage import Release, deidentify, rule_expression, run_stage
from masquerade.plans.template import (
    RULE_KINDS,
    Rule,
    RuleError,
    Template,
    TemplateError,
    check,
    load_template,
    load_templates,
    validate,
)

__all__ = [
    "RULE_KINDS",
    "Release",
    "Rule",
    "RuleError",
    "Template",
    "TemplateError",
    "check",
    "deidentify",
    "load_template",
    "load_templates",
    "rule_expression",
    "run_stage",
    "validate",
]
