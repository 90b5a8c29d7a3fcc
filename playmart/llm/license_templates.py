"""Text templates matched by the licence scanner."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A licence text that allows fuzzy matches as long as all its `key_phrases` are present.

    A template without key phrases is treated as a single phrase and must match word for word.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Phrases that identify a licence family regardless of context.
BASE_PHRASES = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)


def _build_gnu_notices(label: str, name: str, version: str) -> list[Template]:
    """Build templates for the short and standard notices of a GNU licence."""
    standard_notice = (
        f"is free software: you can redistribute it and/or modify it under the terms of the {name} "
        f"as published by the Free Software Foundation, either version {version} of the License"
    )
    key_phrases = (name, f"version {version}")
    return [
        Template(label, text, key_phrases)
        for text in (f"under the {name}, version {version}", standard_notice)
    ]


# Standard notices and opening sentences of common licences.
NOTICES = (
    *_build_gnu_notices("gpl-2.0", "GNU General Public License", "2"),
    *_build_gnu_notices("gpl-3.0", "GNU General Public License", "3"),
    *_build_gnu_notices("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    *_build_gnu_notices("lgpl-3.0", "GNU Lesser General Public License", "3"),
    *_build_gnu_notices("agpl-3.0", "GNU Affero General Public License", "3"),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "cc-by-4.0",
        "licensed under a Creative Commons Attribution 4.0 International License",
        ("Creative Commons Attribution 4.0",),
    ),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0-1.0", "CC0 1.0"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose "
        "with or without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template("mit", "under the MIT License", ("MIT License",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files (the Software), to deal in the Software without restriction",
        ("is hereby granted", "free of charge", "without restriction"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)

TEMPLATES = (*BASE_PHRASES, *NOTICES)
