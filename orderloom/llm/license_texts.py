"""Public licence texts and notices to look for, by SPDX identifier."""

LICENSES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall
be included in all copies or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. Neither the
name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this
software without specific prior written permission.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless required
by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
later version.""",
    "MIT (notice)": "Released under the MIT License.",
    "Apache-2.0 (notice)": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0 (notice)": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-4.0 (notice)": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0 (notice)": "Licensed under CC BY-NC 4.0.",
    "MIT-0": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so.""",
    "0BSD": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "EPL-2.0": """This program and the accompanying materials are made available under the terms of the Eclipse Public License
2.0 which is available at https://www.eclipse.org/legal/epl-2.0""",
    "BSL-1.0": """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit
the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do
so""",
    "Zlib": """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
alter it and redistribute it freely, subject to the following restrictions""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.""",
    "CC0-1.0": """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights
to this software to the public domain worldwide. This software is distributed without any warranty.""",
    "CC0-1.0 (notice)": "This work is licensed under a Creative Commons CC0 1.0 Universal License.",
    "CC0-1.0 (short notice)": "Licensed under CC0 1.0.",
    "MPL-2.0 (notice)": "Licensed under the Mozilla Public License, Version 2.0.",
    "EPL-2.0 (notice)": "Licensed under the Eclipse Public License, Version 2.0.",
    "BSL-1.0 (notice)": "Distributed under the Boost Software License, Version 1.0.",
    "BSD (notice)": "Released under the BSD License.",
    "ISC (notice)": "Released under the ISC License.",
    "GPL (notice)": "Released under the GNU General Public License.",
    "LGPL (notice)": "Released under the GNU Lesser General Public License.",
    "AGPL (notice)": "Released under the GNU Affero General Public License.",
}

# The GNU licences share their notices but for the name, the version and what they call the work.
for _id, _name, _version, _works in (
        ("GPL-2.0", "General", "2", ("program", "library")), ("GPL-3.0", "General", "3", ("program", "library")),
        ("LGPL-2.0", "Library General", "2", ("library", "program")), ("LGPL-2.1", "Lesser General", "2.1", ("library", "program")),
        ("LGPL-3.0", "Lesser General", "3", ("library", "program")), ("AGPL-3.0", "Affero General", "3", ("program", "library"))):
    for _work in _works:
        _other = "" if _work == _works[0] else f" ({_work})"
        _start = f"This {_work} is free software: you can redistribute it and/or modify it under the terms of the GNU {_name} Public License"
        LICENSES.setdefault(f"{_id}-or-later{_other}", f"{_start} as published by the Free Software Foundation, either version {_version} "
                                                       "of the License, or (at your option) any later version.")
        LICENSES[f"{_id}-only{_other}"] = f"{_start} as published by the Free Software Foundation, version {_version}."
    LICENSES.setdefault(f"{_id} (notice)", f"This work is licensed under the GNU {_name} Public License, version {_version}.")

for _id, _name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                   ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                   ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version, _area in (("4.0", "International"), ("3.0", "Unported")):
        _long = "long notice" if f"{_id}-{_version}" == "BY-NC-4.0" else "notice"
        LICENSES.setdefault(f"CC-{_id}-{_version} ({_long})",
                            f"This work is licensed under a Creative Commons {_name} {_version} {_area} License.")
        if _long == "notice":
            LICENSES[f"CC-{_id}-{_version} (short notice)"] = f"Licensed under CC {_id} {_version}."
