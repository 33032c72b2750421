"""Licence texts and notices that the licence scan knows, by SPDX identifier.

Full texts are the public wording of the short permissive licences without their
copyright lines; longer licences are known by the digests of their full texts. Notices are the one-line grants that works carry, built from the
usual openings and the names a licence goes by. More can be passed to the scan.
"""

from __future__ import annotations

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_START = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution.
"""

_BSD_THIRD = """
3. Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific
prior written permission.
"""

_BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED
TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE.
"""

FULL_TEXTS = {
    "MIT": """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software
without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following
conditions:

The above copyright notice and this permission notice shall be included in all copies
or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE
OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and
this permission notice appear in all copies.

""" + _AS_IS,
    "0BSD": """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted.

""" + _AS_IS,
    "BSD-2-Clause": _BSD_START + _BSD_END,
    "BSD-3-Clause": _BSD_START + _BSD_THIRD + _BSD_END,
}

#: SHA-256 of the canonical form of longer full texts, as `license_scan.license_digests` gives it: with and without
#: the appendix on how to apply the licence, and with its links by http and by https.
FULL_TEXT_DIGESTS = {
    "Apache-2.0": [
        "4638ca25e2b8e35c389f00680b601530b2a8b2ec8d611b1b28684c56089e5448",
        "5f2387584671f2fd479b0f20e11783c15b53e2640ca7d7aeb1023fa46ac6090d",
        "67d788ede2c31270407da1ec27cb987361aae153d21b9a4a58cc6fab09a7d693",
        "b212236522ceb7eb549a299ad0e62074e69fed089f38a29e685e4201dabebfce",
        "d094cb6a5c7ce82dcaf808cdd8e3761b6e91f528906c76ce7c2bf5149489792e",
        "d0ab56622959cde812f4955c7856db94f95657ef7eb0391b7c8391382a7033d9",
    ],
    "CC-BY-SA-4.0": [
        "8458499e56fccdacbc0f130213c23dc299399cdf8ba48dc4129a61f7a934bf00",
    ],
    "CC0-1.0": [
        "8a58796fb749d87126983cebc26e6619b99601332e2fee24acbad509518cad3f",
    ],
    "GFDL-1.2": [
        "4f3ee1c1be015aff856b93ce653c3c303a70089b8fa4a5df4bb6de845b5b4a1e",
        "d50c72f802fd65b68fefdacc125a5dc5d60d876b08089cc01d65e48fc4ddee5e",
    ],
    "GFDL-1.3": [
        "6114e20795948f0a37c6787b82086a421c231ab9030dd8f85af59433046cc9e6",
        "c136842c3bb94c66f9158ddea107c935e305b1f3d74c98797ad031c4abf1d065",
    ],
    "GPL-1.0": [
        "21e3b11fb32f9accb80f03d21737ce50fc0069dbfe86cd50e387340fada525d6",
        "b6f369bdd84e6de75aa454489b778914b3d31b942699818c08c8b6b8e362011e",
        "e7f731585e9d5909ec57e449337d50f61b84236e4c90cb5a8ee4b32d9e8bb200",
    ],
    "GPL-2.0": [
        "092d9d848f90267f0bd20f457d8986d05ceca516bdf71596b3a3fb2c9ae07e3a",
        "28187b479319eaa6a28702f05852be06405da66a58cb4b14a4172ad53c24ee07",
        "32916067dc68e49959a93f826e008dd056da7bf98b007f101752eefd93006cb1",
        "5d1ec8579d9c68223bcc9fbf1b048ab91ee757c87322fb3bed8e87a178f24ccf",
        "ca14da858f6655bc05400aeb1dcb4c08df4f4f4bc4b8bc3398bd133ecb454912",
        "f9cf9807e2e5ac5b160d73bdce9541e085753073a312c94c3f51e92139c3ced1",
    ],
    "GPL-3.0": [
        "3835f2fcbd3bf8a77e8420d22d145305e26d4eb3929038b927ffbf4d2bf2d5a9",
        "38b9805baacee0af90db47e7965028fbea91d9fe8e641051f8e939844e47ac18",
        "77c73f62a903e2943f43ad1cda7cb58ba8aba4c43b2a05b9ce6cc994175debec",
        "b7d8dce31dc6c870c89a52b2dffebe6ea5c17b09723d53edc6fa7d45b8c9cb9c",
        "fa4e8d0c3aaec795b571b8bd4fb8c3b27ad3678e00a1b1bbae1bf6a11790549f",
    ],
    "LGPL-2.0": [
        "67ed76d8eca67e3492d8f419caf8231e46c5323b20f0b086cc1973146d753901",
        "98b507f85ae2e301a069a0a6792cb3f803cd3242fc34fd5e100d03bf30966c69",
        "fe4137135186f54987531d2889b286014e6628f86033fce3b12db2a979d0d813",
    ],
    "LGPL-2.1": [
        "8f8fcf66386acf5386ca26833c3b09bed6672280da5769133e4ce7c3cc47ded6",
        "ae0993f0d54d628dcacf519f9cd842577b53cd5b5af2602713596edd53fa1133",
        "eff97d5cecec1566811399644ac3211023c9ccd006c1d469daf18311199076b1",
    ],
    "LGPL-3.0": [
        "9111884d93a72b30a3d024876dab3d755949ac2cfab230268a4169a93b86560c",
    ],
    "MPL-1.1": [
        "9e9cbb59371a4670b6f733319f6ce50afbbbc62a8d0783324c526312eb494ae9",
        "e9a3362fdacdfd3b775402a113e0b096b648a0e7301c791d928dac97c6299101",
    ],
    "MPL-2.0": [
        "503ec9df345a64ee28ec8292e7341c71a0a43906106afdd1abbadaf35baf4375",
        "a3767965140ac922c71c53872d955fc7f97346aa6a36d9cf4585184ff5d0b4de",
    ],
}

#: The names a licence goes by in one-line notices.
NAMES = {
    "MIT": ["the MIT License", "the MIT licence terms", "MIT"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 license", "Apache-2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License", "BSD-3-Clause"],
    "ISC": ["the ISC License", "ISC"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "MPL-2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU General Public License v2.0", "GPL-2.0", "GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU General Public License v3.0", "GPL-3.0", "GPLv3"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "LGPL-3.0"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "AGPL-3.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "CC0"],
    "CC-BY-4.0": ["CC BY 4.0", "the Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "the Creative Commons Attribution-NonCommercial 4.0 International License"],
}

OPENINGS = [
    "Licensed under", "Released under", "Distributed under", "Available under", "SPDX-License-Identifier:",
    "This work is licensed under", "This file is licensed under", "This software is licensed under",
    "This project is licensed under", "This program is licensed under", "This software is released under",
]


def known_licenses() -> list[tuple[str, str]]:
    """(license_id, text) of every full text and one-line notice."""
    notices = [(i, f"{opening} {name}") for i, names in NAMES.items() for name in names for opening in OPENINGS]
    return [*FULL_TEXTS.items(), *notices]


def known_digests() -> list[tuple[str, str]]:
    """(license_id, digest) of every full text that is known by its digest only."""
    return [(i, digest) for i, digests in FULL_TEXT_DIGESTS.items() for digest in digests]
