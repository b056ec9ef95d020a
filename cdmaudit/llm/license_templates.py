"""Wording of common licence notices, as templates.

``[[`` and ``]]`` enclose wording that may be missing.  ``{n}`` stands for up to n words that a
project puts in, such as a name or a year.  Everything else is mandatory.  Case and punctuation
don't count.
"""

BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
    " that the following conditions are met: [[1.]] Redistributions of source code must retain the above"
    " copyright notice, this list of conditions and the following disclaimer. [[2.]] Redistributions in binary"
    " form must reproduce the above copyright notice, this list of conditions and the following disclaimer in"
    " the documentation and/or other materials provided with the distribution."
)
BSD_ENDORSEMENT = (
    " [[3.]] Neither the name of {12} nor [[the names of]] its contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission."
)
BSD_DISCLAIMER = (
    " This software is provided by {12} as is and any express or implied warranties, including, but not limited"
    " to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no"
    " event shall {12} be liable for any direct, indirect, incidental, special, exemplary, or consequential"
    " damages (including, but not limited to, procurement of substitute goods or services; loss of use, data, or"
    " profits; or business interruption) however caused and on any theory of liability, whether in contract,"
    " strict liability, or tort (including negligence or otherwise) arising in any way out of the use of this"
    " software, even if advised of the possibility of such damage."
)

TEMPLATES = {
    "apache-2.0": ["licensed under [[the terms of]] the Apache License, Version 2.0"],
    "gpl-2.0": [
        "licensed under [[the terms of]] the GNU General Public License, version 2",
        "under the terms of the GNU General Public License as published by the Free Software Foundation;"
        " either version 2 of the License, or [[(at your option)]] any later version",
    ],
    "gpl-3.0": [
        "licensed under [[the terms of]] the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation,"
        " either version 3 of the License, or [[(at your option)]] any later version",
    ],
    "cc-by-4.0": [
        "licensed under [[a]] CC BY 4.0",
        "licensed under [[a]] Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-nc-4.0": [
        "licensed under [[a]] CC BY-NC 4.0",
        "licensed under [[a]] Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "cc-by-sa-4.0": [
        "licensed under [[a]] CC BY-SA 4.0",
        "licensed under [[a]] Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "mit-text": [
        "released under the MIT License",
        "licensed under [[the terms of]] the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the Software), to deal in the Software without restriction,"
        " including without limitation the rights to use, copy, modify, merge, publish, distribute,"
        " sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is"
        " furnished to do so, subject to the following conditions: The above copyright notice and this"
        " permission notice [[(including the next paragraph)]] shall be included in all copies or substantial"
        " portions of the Software. The Software is provided as is, without warranty of any kind, express or"
        " implied, including but not limited to the warranties of merchantability, fitness for a particular purpose"
        " and noninfringement. In no event shall {12} be liable for any claim, damages or other liability, whether"
        " in an action of contract, tort or otherwise, arising from, out of or in connection with the Software or"
        " the use or other dealings in the Software.",
    ],
    "isc": [
        "Permission to use, copy, modify, and[[/or]] distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
        " The software is provided as is and {12} disclaims all warranties with regard to this software including"
        " all implied warranties of merchantability and fitness. In no event shall {12} be liable for any special,"
        " direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or"
        " profits, whether in an action of contract, negligence or other tortious action, arising out of or in"
        " connection with the use or performance of this software.",
    ],
    "bsd-2-clause": [BSD_CONDITIONS + BSD_DISCLAIMER],
    "bsd-3-clause": [BSD_CONDITIONS + BSD_ENDORSEMENT + BSD_DISCLAIMER],
    "all-rights-reserved": ["Copyright [[(c)]] {12} all rights reserved"],
}
