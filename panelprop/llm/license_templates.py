"""Wording of common software licenses and of the notices that apply them.

Words are lower-case runs of letters and digits. ``<<optional>> ... <<end>>``
may be missing, ``<<any N>>`` stands for one to N words such as names. All
other words are mandatory.
"""

from __future__ import annotations

_MIT = """
permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish
distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the
following conditions the above copyright notice and this permission notice <<optional>> including the next paragraph <<end>> shall be
included in all copies or substantial portions of the software the software is provided as is without warranty of any kind express or implied
including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the
<<any 8>> be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in
connection with the software or the use or other dealings in the software"""

_ISC = """
permission to use copy modify and <<optional>> or <<end>> distribute this software for any purpose with or without fee is hereby granted
provided that the above copyright notice and this permission notice appear in all copies the software is provided as is and <<any 8>>
disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness in no event shall
<<any 8>> be liable for any special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or
profits whether in an action of contract negligence or other tortious action arising out of or in connection with the use or performance of
this software"""

_BSD_TERMS = """
redistribution and use in source and binary forms with or without modification are permitted
<<optional>> subject to the limitations in the disclaimer below <<end>> provided that the following conditions are met
<<optional>> 1 <<end>> redistributions of source code must retain the above copyright notice this list of conditions and the following
disclaimer <<optional>> 2 <<end>> redistributions in binary form must reproduce the above copyright notice this list of conditions and the
following disclaimer in the documentation and or other materials provided with the distribution"""

_BSD_ADVERTISING = """
<<optional>> 3 <<end>> all advertising materials mentioning features or use of this software must display the following acknowledgement this
product includes software developed by <<any 20>>"""

_BSD_NAMES = """
neither the name of <<any 12>> nor the names of its contributors may be used to endorse or promote products derived from this software
without specific prior written permission"""

_BSD_DISCLAIMER = """
this software is provided by <<any 12>> as is and any express or implied warranties including but not limited to the implied warranties of
merchantability and fitness for a particular purpose are disclaimed in no event shall <<any 12>> be liable for any direct indirect incidental
special exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of use data or
profits or business interruption however caused and on any theory of liability whether in contract strict liability or tort including
negligence or otherwise arising in any way out of the use of this software even if advised of the possibility of such damage"""

_UNLICENSE = """
this is free and unencumbered software released into the public domain anyone is free to copy modify publish use compile sell or distribute
this software either in source code form or as a compiled binary for any purpose commercial or non commercial and by any means in
jurisdictions that recognize copyright laws the author or authors of this software dedicate any and all copyright interest in the software to
the public domain we make this dedication for the benefit of the public at large and to the detriment of our heirs and successors we intend
this dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this software under copyright law the
software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability
fitness for a particular purpose and noninfringement in no event shall the authors be liable for any claim damages or other liability whether
in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software"""

_APACHE_NOTICE = """
licensed under the apache license version 2 0 the license you may not use <<any 4>> except in compliance with the license you may obtain a
copy of the license at <<optional>> http <<end>> <<optional>> https <<end>> www apache org licenses license 2 0 <<optional>> txt <<end>>
<<optional>> html <<end>> unless required by applicable law or agreed to in writing software distributed under the license is distributed on
an as is basis without warranties or conditions of any kind either express or implied see the license for the specific language governing
permissions and limitations under the license"""

_MPL_NOTICE = """
this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this file you
can obtain one at <<optional>> http <<end>> <<optional>> https <<end>> mozilla org mpl 2 0"""


def _gnu_notice(name: str, version: str) -> str:
    """The notice that the GNU licenses ask programs to carry."""
    return f"""
is free software you can redistribute it and or modify it under the terms of the gnu {name} general public license as published by the
free software foundation <<optional>> either <<end>> version {version} of the license <<optional>> or at your option any later version <<end>>
<<any 6>> is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or
fitness for a particular purpose see the gnu {name} general public license for more details"""


#: Whole license texts and standard notices.
LICENSES = (
    (_MIT, "mit-text"),
    (_ISC, "isc"),
    (_BSD_TERMS + _BSD_DISCLAIMER, "bsd-2-clause"),
    (_BSD_TERMS + " <<optional>> 3 <<end>> " + _BSD_NAMES + _BSD_DISCLAIMER, "bsd-3-clause"),
    (_BSD_TERMS + _BSD_ADVERTISING + " <<optional>> 4 <<end>> " + _BSD_NAMES + _BSD_DISCLAIMER, "bsd-4-clause"),
    (_UNLICENSE, "unlicense"),
    (_APACHE_NOTICE, "apache-2.0-notice"),
    (_MPL_NOTICE, "mpl-2.0-notice"),
    (_gnu_notice("", "2"), "gpl-2.0-notice"),
    (_gnu_notice("", "3"), "gpl-3.0-notice"),
    (_gnu_notice("lesser", "2 1"), "lgpl-2.1-notice"),
    (_gnu_notice("lesser", "3"), "lgpl-3.0-notice"),
    (_gnu_notice("affero", "3"), "agpl-3.0-notice"),
)

#: One-line notices.
SHORT_NOTICES = (
    ("licensed under the apache license <<optional>> version <<end>> 2 0", "apache-2.0"),
    ("licensed under the gnu general public license <<optional>> version <<end>> 2", "gpl-2.0"),
    ("licensed under the gnu general public license <<optional>> version <<end>> 3", "gpl-3.0"),
    ("released under the <<optional>> terms of the <<end>> mit license", "mit-notice"),
    ("licensed under the <<optional>> terms of the <<end>> mit license", "mit-notice"),
    ("licensed under <<optional>> a <<end>> <<optional>> creative commons <<end>> cc by 4 0", "cc-by-4.0"),
    ("licensed under <<optional>> a <<end>> <<optional>> creative commons <<end>> cc by sa 4 0", "cc-by-sa-4.0"),
    ("licensed under <<optional>> a <<end>> <<optional>> creative commons <<end>> cc by nc 4 0", "cc-by-nc-4.0"),
    ("copyright <<optional>> c <<end>> <<any 8>> all rights reserved", "copyright-notice"),
    ("all rights reserved", "all-rights-reserved"),
)
