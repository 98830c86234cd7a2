"""Licence signatures, as regular expressions over lower-case words joined by single spaces.

Each line gives a label, a kind (see `licenses.RULE_KINDS`) and a pattern. The part of a pattern
between angle brackets is its keyword: the rule runs only on texts that contain it. `~` stands for
an optional "version", "ver" or "v" before a number, and `...` for up to eight words. If two rules
match the same span with the same priority, the earlier one takes precedence.
"""

# Phrases that unambiguously identify a licence. Their labels are reported even if suppressed.
BASE = """
mit             base    <under the mit license>
apache-2        base    <apache license version 2>
cc-by-nc        base    <cc by nc>
"""

PERMISSIVE = """
mit             tag     spdx license <identifier mit>
mit             text    permission is hereby granted free of charge to any person <obtaining a copy of this software> and associated documentation files
mit             text    this permission notice shall be included in all copies or <substantial portions of the software>
mit             notice  under (?:the |an )?(?:terms of the )?(?:expat )?<mit licen>[sc]e
mit             notice  governed by (?:an|the) <mit style> licen[sc]e
mit             link    <opensource org licenses mit>
mit             link    <mit license org>
mit             name    <mit licen>[sc]ed?
mit             name    <expat licen>[sc]e
mit-0           tag     spdx license <identifier mit 0>
mit-0           name    <mit no attribution>
x11             text    the name of the <x consortium> shall not be used in advertising
x11             name    (?:mit )?<x11 licen>[sc]e
apache-2        tag     spdx license <identifier apache 2> 0
apache-2        notice  under (?:the )?(?:terms of the )?<apache >(?:software )?licen[sc]e ~2(?: 0)?
apache-2        text    licensed to the <apache software foundation> asf under one or more contributor license agreements
apache-2        link    <apache org licenses> license 2 0
apache-2        link    <opensource org licenses apache> 2 0
apache-2        version <apache >(?:software )?licen[sc]e ~2(?: 0)?
apache-2        version <apache >~2(?: 0)? licen[sc]ed?
apache-1.1      tag     spdx license <identifier apache 1> 1
apache-1.1      version <apache >(?:software )?licen[sc]e ~1 1
apache          name    <apache >(?:software )?licen[sc]ed?
bsd-0-clause    tag     spdx license <identifier 0bsd>
bsd-0-clause    version (?:bsd )?<zero clause> (?:bsd(?: licen[sc]e)?|licen[sc]e)
bsd-2-clause    tag     spdx license <identifier bsd 2> clause
bsd-2-clause    link    <opensource org licenses bsd 2> clause
bsd-2-clause    version <bsd 2 clause>(?: simplified)?(?: licen[sc]e)?
bsd-2-clause    version (?:2|two) <clause bsd>(?: licen[sc]e)?
bsd-2-clause    version (?:simplified |free)<bsd licen>[sc]e
bsd-3-clause    tag     spdx license <identifier bsd 3> clause
bsd-3-clause    text    neither the name of ... nor the names of its contributors may be used to <endorse or promote>
bsd-3-clause    link    <opensource org licenses bsd 3> clause
bsd-3-clause    version <bsd 3 clause>(?: new or revised)?(?: licen[sc]e)?
bsd-3-clause    version (?:3|three) <clause bsd>(?: licen[sc]e)?
bsd-3-clause    version (?:new|modified|revised) <bsd licen>[sc]e
bsd-4-clause    tag     spdx license <identifier bsd 4> clause
bsd-4-clause    text    all <advertising materials mentioning> features or use of this software must display
bsd-4-clause    version (?:original|4 clause|four clause) <bsd licen>[sc]e
bsd             text    redistribution and use in <source and binary forms> with or without modification are permitted
bsd             name    <bsd >(?:style |like )?licen[sc]ed?
isc             tag     spdx license <identifier isc>
isc             text    permission to use copy modify and(?: or)? distribute this software for any purpose <with or without fee> is hereby granted
isc             name    <isc licen>[sc]ed?
zlib            tag     spdx license <identifier zlib>
zlib            text    the origin of this software <must not be misrepresented>
zlib            name    <zlib >(?:libpng )?licen[sc]e
boost-1         tag     spdx license <identifier bsl 1> 0
boost-1         link    <boost org license> 1 0
boost-1         name    <boost software licen>[sc]e(?: ~1 0)?
python-2        tag     <spdx license identifier> (?:python|psf) 2 0
python-2        name    <python software foundation licen>[sc]e
postgresql      name    <postgresql licen>[sc]e
openssl         text    software developed by the <openssl project> for use in the openssl toolkit
openssl         name    <openssl licen>[sc]e
php             name    <php licen>[sc]e ~3(?: 01?)?
ruby            notice  under the <same terms as ruby>(?: itself)?
ncsa            name    (?:university of illinois )?<ncsa >(?:open source )?licen[sc]e
artistic-2      tag     spdx license <identifier artistic 2> 0
artistic-2      version <artistic licen>[sc]e ~2(?: 0)?
artistic-1      version <artistic licen>[sc]e ~1(?: 0)?
artistic-1      notice  under the <same terms as perl>(?: 5)?(?: itself)?
afl             name    <academic free licen>[sc]e(?: ~[123] [01])?
ecl-2           name    <educational community licen>[sc]e(?: ~2 0)?
upl-1           name    <universal permissive licen>[sc]e(?: ~1 0)?
blueoak-1       name    <blue oak model licen>[sc]e
mulan-2         name    <mulan >(?:psl|permissive software licen[sc]e)(?: ~2)?
ms-pl           name    <microsoft public licen>[sc]e
w3c             name    <w3c >(?:software|document)(?: and document)?(?: notice and)? licen[sc]e
unicode         name    <unicode >(?:inc )?licen[sc]e (?:agreement|~3)
zpl             name    <zope public licen>[sc]e
json            text    the software shall be used for <good not evil>
beerware        text    you can <buy me a beer in return>
beerware        name    <beer> ?ware licen[sc]e
wtfpl           name    <wtfpl>
"""

COPYLEFT = """
agpl-3          tag     spdx license <identifier agpl 3> 0
agpl-3          text    gnu <affero general public licen>[sc]e as published by the free software foundation (?:either )?version 3
agpl-3          link    <gnu org licenses agpl>(?: 3 0)?
agpl-3          variant (?:gnu )?<affero >(?:general public licen[sc]e|gpl) (?:agpl )?~3(?: 0)?
agpl-3          version (?:gnu )?<agpl> ?~3(?: 0)?
agpl            name    (?:gnu )?<affero >(?:general public licen[sc]e|gpl)
agpl            name    (?:gnu|under the) <agpl>
lgpl-3          tag     spdx license <identifier lgpl 3> 0
lgpl-3          text    gnu <lesser general public licen>[sc]e as published by the free software foundation (?:either )?version 3
lgpl-3          link    <gnu org licenses lgpl 3> 0
lgpl-3          variant (?:gnu )?<lesser >(?:general public licen[sc]e|gpl) (?:lgpl )?~3(?: 0)?
lgpl-3          version (?:gnu )?<lgpl> ?~3(?: 0)?
lgpl-2.1        tag     spdx license <identifier lgpl 2> 1
lgpl-2.1        text    gnu <lesser general public licen>[sc]e as published by the free software foundation (?:either )?version 2 1
lgpl-2.1        link    gnu org licenses (?:old licenses )?<lgpl 2 1>
lgpl-2.1        variant (?:gnu )?<lesser >(?:general public licen[sc]e|gpl) (?:lgpl )?~2 1
lgpl-2.1        version (?:gnu )?<lgpl> ?~2 1
lgpl-2          tag     spdx license <identifier lgpl 2> 0
lgpl-2          variant (?:gnu )?<library general public licen>[sc]e(?: ~2)?
lgpl-2          version (?:gnu )?<lgpl> ?~2(?: 0)?
lgpl            name    (?:gnu )?<lesser >(?:general public licen[sc]e|gpl)
lgpl            name    (?:gnu|under the) <lgpl>
gpl-3           tag     spdx license <identifier gpl 3> 0
gpl-3           text    <gnu general public licen>[sc]e as published by the free software foundation (?:either )?version 3
gpl-3           link    <gnu org licenses gpl 3> 0
gpl-3           version (?:gnu )?<general public licen>[sc]e (?:gpl )?~3(?: 0)?
gpl-3           version version 3 of the <gnu g>(?:eneral public licen[sc]e|pl)
gpl-3           version (?:gnu )?<gpl> ?~3(?: 0)?
gpl-2           tag     spdx license <identifier gpl 2> 0
gpl-2           text    <gnu general public licen>[sc]e as published by the free software foundation (?:either )?version 2
gpl-2           link    gnu org licenses (?:old licenses )?<gpl 2 0>
gpl-2           version (?:gnu )?<general public licen>[sc]e (?:gpl )?~2(?: 0)?
gpl-2           version version 2 of the <gnu g>(?:eneral public licen[sc]e|pl)
gpl-2           version (?:gnu )?<gpl> ?~2(?: 0)?
gpl-1           version (?:gnu )?<general public licen>[sc]e ~1(?: 0)?
gpl             name    (?:gnu )?<general public licen>[sc]e
gpl             name    (?:gnu|under the) <gpl>
gpl             name    <gpl licen>[sc]ed?
gpl             name    <licence publique générale> gnu
gpl             name    <licencia pública general> (?:de )?gnu
gfdl-1.3        tag     spdx license <identifier gfdl 1> 3
gfdl-1.3        version (?:gnu )?<free documentation licen>[sc]e ~1 3
gfdl-1.2        version (?:gnu )?<free documentation licen>[sc]e ~1 2
gfdl            text    with no <invariant sections> no front cover texts and no back cover texts
gfdl            name    (?:gnu )?<free documentation licen>[sc]e
gfdl            name    <gfdl>
gfdl            name    gnu <lizenz für freie dokumentation>
mpl-2           tag     spdx license <identifier mpl 2> 0
mpl-2           text    if a <copy of the mpl> was not distributed with this file
mpl-2           link    <mozilla org mpl 2> 0
mpl-2           version <mozilla public licen>[sc]e (?:mpl )?~2(?: 0)?
mpl-2           version <mpl >~2 0
mpl-1.1         tag     spdx license <identifier mpl 1> 1
mpl-1.1         version <mozilla public licen>[sc]e (?:mpl )?~1 1
mpl             name    <mozilla public licen>[sc]e
epl-2           tag     spdx license <identifier epl 2> 0
epl-2           link    <eclipse org legal epl> (?:2 0|v20)
epl-2           version <eclipse public licen>[sc]e (?:epl )?~2(?: 0)?
epl-1           tag     spdx license <identifier epl 1> 0
epl-1           link    <eclipse org legal epl> v10
epl-1           version <eclipse public licen>[sc]e (?:epl )?~1(?: 0)?
epl             name    <eclipse public licen>[sc]e
cddl            tag     spdx license <identifier cddl> 1 [01]
cddl            name    <common development and distribution> licen[sc]e
cpl-1           name    <common public licen>[sc]e(?: ~1 0)?
cpal-1          name    <common public attribution> licen[sc]e
eupl            tag     spdx license <identifier eupl> 1 [012]
eupl            notice  licen[sc]ed under the <eupl>
eupl            name    <european union public licen>[sc]e
osl             name    <open software licen>[sc]e ~[123] [01]
ms-rl           name    <microsoft reciprocal> licen[sc]e
cecill          name    (?:licence|under the|governed by the) <cecill>(?: [bc])?
lppl            name    <latex project public licen>[sc]e
apsl            name    <apple public source licen>[sc]e
ipl-1           name    <ibm public licen>[sc]e
qpl-1           name    <q public licen>[sc]e
sleepycat       name    <sleepycat> (?:public )?licen[sc]e
ofl             tag     spdx license <identifier ofl> 1 [01]
ofl             link    scripts <sil org ofl>
ofl             name    (?:sil )?<open font licen>[sc]e
"""

CREATIVE_COMMONS = """
cc-by-nc-nd     tag     spdx license <identifier cc by nc nd>
cc-by-nc-nd     link    creativecommons org <licenses by nc nd>
cc-by-nc-nd     variant (?:cc|creative commons) <by nc nd>
cc-by-nc-nd     variant (?:creative commons )?<attribution non> ?commercial no ?deriv(?:s|atives|ative works)
cc-by-nc-nd     variant <namensnennung> (?:nicht ?kommerziell|keine kommerzielle nutzung) keine ?bearbeitung(?:en)?
cc-by-nc-nd     variant attribution pas d(?: |’)<utilisation commerciale> pas de modifications?
cc-by-nc-nd     variant (?:atribución|reconocimiento) no ?<comercial sin> ?(?:obra ?)?derivadas?
cc-by-nc-sa     tag     spdx license <identifier cc by nc sa>
cc-by-nc-sa     link    creativecommons org <licenses by nc sa>
cc-by-nc-sa     variant (?:cc|creative commons) <by nc sa>
cc-by-nc-sa     variant (?:creative commons )?<attribution non> ?commercial share ?alike
cc-by-nc-sa     variant <namensnennung> (?:nicht ?kommerziell|keine kommerzielle nutzung) weitergabe unter gleichen bedingungen
cc-by-nc-sa     variant attribution pas d(?: |’)<utilisation commerciale> partage dans les mêmes conditions
cc-by-nc-sa     variant (?:atribución|reconocimiento) no ?<comercial compartir> ?igual
cc-by-nc        tag     spdx license <identifier cc by nc>
cc-by-nc        link    creativecommons org <licenses by nc>
cc-by-nc        variant <creative commons by nc>
cc-by-nc        variant (?:creative commons )?<attribution non> ?commercial
cc-by-nc        variant <namensnennung> (?:nicht ?kommerziell|keine kommerzielle nutzung)
cc-by-nc        variant attribution pas d(?: |’)<utilisation commerciale>
cc-by-nc        variant (?:atribución|reconocimiento) no ?<comercial>
cc-by-nd        tag     spdx license <identifier cc by nd>
cc-by-nd        link    creativecommons org <licenses by nd>
cc-by-nd        variant <cc by nd>
cc-by-nd        variant (?:creative commons )?<attribution no> ?deriv(?:s|atives|ative works)
cc-by-nd        variant <namensnennung> keine ?bearbeitung(?:en)?
cc-by-nd        variant <attribution pas de modification>s?
cc-by-nd        variant (?:atribución|reconocimiento) sin ?(?:obra ?)?<derivada>s?
cc-by-sa        tag     spdx license <identifier cc by sa>
cc-by-sa        link    creativecommons org <licenses by sa>
cc-by-sa        variant (?:cc|creative commons) <by sa>
cc-by-sa        variant (?:creative commons )?<attribution share> ?alike
cc-by-sa        variant <namensnennung> weitergabe unter gleichen bedingungen
cc-by-sa        variant <attribution partage> dans les mêmes conditions
cc-by-sa        variant (?:atribución|reconocimiento) <compartir> ?igual
cc-by           tag     spdx license <identifier cc by> [1-4] [05]
cc-by           link    <creativecommons org licenses by> [1-4] [05]
cc-by           version <cc by> (?:[1-4] [05]|licen[sc]e)
cc-by           version under (?:a |the )?<cc by>
cc-by           version <creative commons> (?:attribution|namensnennung|atribución|reconocimiento)
cc              name    <creative commons> (?:licen[sc]e|lizenz)
cc              name    (?:licence|licencia(?: de)?) <creative commons>
cc              hint    <some rights reserved>
"""

DATA_AND_PUBLIC_DOMAIN = """
cc0             tag     spdx license <identifier cc0> 1 0
cc0             link    creativecommons org <publicdomain zero>
cc0             text    has waived all copyright and related or <neighboring rights>
cc0             version <cc0> (?:1 0|licen[sc]e|public domain)
cc0             version (?:under|creative commons)(?: the| a)? <cc0>
cc0             version <creative commons zero>
unlicense       tag     spdx license <identifier unlicense>
unlicense       text    this is <free and unencumbered software> released into the public domain
unlicense       link    <unlicense org>
unlicense       notice  under <the unlicense>
public-domain   link    creativecommons org <publicdomain mark>
public-domain   notice  (?:released|placed|dedicated) (?:in|into|to) the <public domain>
public-domain   notice  this (?:work|file|code|software|image|text) is in the <public domain>
public-domain   notice  (?:dieses werk|diese datei) ist <gemeinfrei>
public-domain   notice  (?:placée?|œuvre est) dans le <domaine public>
public-domain   notice  obra (?:es de|está en el) <dominio público>
odbl-1          tag     spdx license <identifier odbl> 1 0
odbl-1          link    <opendatacommons org> licenses odbl
odbl-1          name    <open database licen>[sc]e
odc-by-1        link    <opendatacommons org> licenses by
odc-by-1        name    <open data commons attribution>
pddl-1          name    <public domain dedication and licen>[sc]e
cdla-permissive name    (?:cdla|community data license agreement) <permissive>
cdla-sharing    name    (?:cdla|community data license agreement) <sharing>
ogl-canada      variant <open government licen>[sc]e canada
ogl-uk          link    <nationalarchives gov uk> doc open government licence
ogl-uk          version <open government licen>[sc]e ~[123] 0
etalab          name    <licence ouverte> (?:etalab|open licen[sc]e|~[12] 0)
dl-de           name    <datenlizenz deutschland>
free-art        name    <free art licen>[sc]e
free-art        name    <licence art libre>
"""

RESTRICTED = """
busl-1.1        tag     spdx license <identifier busl> 1 1
busl-1.1        name    <business source licen>[sc]e
sspl-1          name    <server side public licen>[sc]e
elastic-2       version <elastic licen>[sc]e ~2(?: 0)?
commons-clause  name    <commons clause> licen[sc]e condition
polyform        name    <polyform> (?:noncommercial|shield|strict|small business|perimeter|free trial)
openrail        name    (?:creativeml|bigscience|bigcode)< open> ?rail
no-ai-training  notice  (?:may|must|shall) <not be used> (?:to train|for training|for the training of) (?:any )?(?:ai|artificial intelligence|machine learning)
no-ai-training  notice  rights for <text and data mining> ... (?:are )?reserved
non-commercial  notice  for (?:personal (?:and |or )?)?non ?<commercial >(?:use|purposes) only
non-commercial  notice  <commercial use is> (?:strictly )?(?:prohibited|forbidden|not permitted)
proprietary     notice  <unauthori>[sz]ed (?:copying|reproduction|distribution) ... is strictly prohibited
proprietary     notice  no part of this ... <may be reproduced>
proprietary     name    <proprietary and confidential>
proprietary     name    <confidential and proprietary>
proprietary     name    <end user licen>[sc]e agreement
rights-reserved hint    <all rights reserved>
rights-reserved hint    <alle rechte vorbehalten>
rights-reserved hint    <tous droits r>[eé]serv[eé]s
rights-reserved hint    <todos los derechos reservados>
rights-reserved hint    <tutti i diritti riservati>
rights-reserved hint    <todos os direitos reservados>
rights-reserved hint    <alle rechten voorbehouden>
"""

SIGNATURES = (
    BASE
    + PERMISSIVE
    + COPYLEFT
    + CREATIVE_COMMONS
    + DATA_AND_PUBLIC_DOMAIN
    + RESTRICTED
)
